"""Text preprocessing for language-model training: filtering, deduplication, scoring, mixing, formatting and packing.

Document operators take a DataFrame with an integer ``doc_id`` and a string ``text``. They read only the columns they
require, so extra columns are safe regardless of name. Nothing else in the library imports this
package.
"""
