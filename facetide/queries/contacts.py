"""Queries that group the email and phone contact lists by name and by shared contact details."""

from pyspark.sql import DataFrame, SparkSession

from facetide.operators.identities import resolve_identity_groups
from facetide.operators.joins import cogroup
from facetide.sources.dataset import load
from facetide.sources.scratch import materialize, create_scratch_folder
from facetide.sources.text import log_rows


def cogroup_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all emails and phone numbers for each name, and log the resulting rows."""
    inputs = {
        "emails": load(spark, data_dir, "contact_emails"),
        "phones": load(spark, data_dir, "contact_phones"),
    }
    return log_rows(
        materialize(cogroup(inputs, "name")),
        "contacts",
        create_scratch_folder(spark, "log"),
    )


CONTACT_LISTS_SQL = """
SELECT name,
    coalesce(list(detail ORDER BY detail NULLS FIRST) FILTER (kind = 'email'), []) AS emails,
    coalesce(list(detail ORDER BY detail NULLS FIRST) FILTER (kind = 'phone'), []) AS phones
FROM (SELECT name, 'email' AS kind, email AS detail FROM contact_emails
    UNION ALL SELECT name, 'phone', phone FROM contact_phones)
GROUP BY name
"""


def contact_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each name's identity group: the connected component of names linked by a shared email or phone."""
    contact_details = {
        "email": load(spark, data_dir, "contact_emails"),
        "phone": load(spark, data_dir, "contact_phones"),
    }
    return resolve_identity_groups(contact_details)


IDENTITY_GROUPS_SQL = """
WITH RECURSIVE details AS (
    SELECT name, 'email' AS kind, email AS detail FROM contact_emails WHERE name <> ''
    UNION SELECT name, 'phone', phone FROM contact_phones WHERE name <> ''),
owners AS (SELECT name, min(name) OVER (PARTITION BY kind, detail) AS owner FROM details WHERE detail <> ''),
links AS (SELECT name AS a, owner AS b FROM owners UNION SELECT owner, name FROM owners),
reached AS (
    SELECT name, name AS origin FROM details WHERE name NOT IN (SELECT name FROM owners WHERE owner < name)
    UNION SELECT b, origin FROM reached JOIN links ON a = name WHERE origin < b),
grouped AS (SELECT name, min(origin) AS group_name FROM reached GROUP BY name)
SELECT *, count(*) OVER (PARTITION BY group_name) AS group_size FROM grouped
"""
