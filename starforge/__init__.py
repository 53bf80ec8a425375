"""starforge: a star-schema warehouse for film-rental data, built as Spark jobs.

The package turns the normalised operational tables of a rental business
(rentals, payments, copies, films, categories, renters, stores, staff and
their addresses) into a star schema: calendar, category, film, customer,
store and staff dimensions with surrogate keys, and a revenue fact at a
chosen grain.  It checks the star's integrity, publishes it through a
staged, all-or-nothing swap, keeps it current incrementally and answers
revenue, trend and top-k reports over it.

Every step is a DataFrame plan that Spark optimises and runs; nothing is
collected to the driver except tiny control values (row counts, a manifest).

Layout:

* ``sources``    -- declared schemas and readers of the operational tables,
                    version reduction and arrival validation.
* ``functions``  -- column expressions (calendar attributes, names, folding).
* ``operators``  -- reusable relational building blocks: surrogate keys,
                    key lookups, integrity checks, bounded broadcasts.
* ``plans``      -- the dimension and fact builds and the reports.
* ``warehouse``  -- stored tables, staged publication and incremental loads.
* ``streaming``  -- continuous daily counts over the change streams.
* ``jobs``       -- one callable per named job, taking ``(spark, source_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
