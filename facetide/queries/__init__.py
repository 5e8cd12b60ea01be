"""Jobs and reports with their default parameters, each exposed as a function of ``(spark, data_dir)``.

``data_dir`` is a read-only dataset folder (see ``facetide.sources.dataset``). Job output goes to a scratch folder that
exists for the application's lifetime; to persist it, call the job in ``facetide.plans`` or ``facetide.streaming``.

Where the result can be expressed in SQL, the function is paired with a simple reference query in DuckDB's dialect. The
tests compare the two.
"""
