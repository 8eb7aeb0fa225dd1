"""docflow: turn batches of business documents into analytics tables on Apache Spark.

The package extracts field/value pairs from the HTML tables of decoded documents,
turns them into records, exports those as JSON, XML or CSV flat files named by
reporting period, reconciles sources against outputs in an append-only ledger, and
loads the flat files through Bronze, Silver and Gold tables.

Layout:

- ``functions``: ``Column -> Column`` building blocks (names, HTML tables, payloads, rendering).
- ``operators``: ``DataFrame -> DataFrame`` steps of the document flow.
- ``sources``: readers of the input tables and folders, and the named-file sink.
- ``streaming``: Structured Streaming loaders for Bronze and Silver.
- ``plans``: whole jobs that compose the operators over a folder of input tables.
"""

__all__ = ["session"]
