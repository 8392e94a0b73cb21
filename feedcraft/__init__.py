"""feedcraft: supplier feeds, catalog quality and SEO audits as Spark jobs.

The package turns landed supplier stock files, XML exports and crawled pages
into uniform stock tables, matches them to a shop catalog, plans product
inserts and guarded price changes, and audits catalog completeness and
on-page SEO. Every job is a DataFrame transform; nothing is collected to the
driver except small registries and scalar counts.

Layout:
    sources/    readers for tables, the feed registry and XML documents
    functions/  Column -> Column helpers (text, numbers, HTML, slugs)
    operators/  DataFrame -> DataFrame transforms, one module per area
    plans/      whole jobs taking (spark, tables_dir) and writing results
    streaming/  Structured Streaming jobs
    sinks/      file writers (stock CSV, reports, snapshots)
"""

__version__ = "0.1.0"
