"""filingflow: Spark jobs for versioned funding applications and their line items.

Applications arrive as JSON records from a paged HTTP API, in several versions
("Original", later "Current"). The library lands those pages, decodes them into
raw tables partitioned by funding year, resolves each application to its
preferred version, attaches line items, checks data quality and answers the
reporting questions, all as DataFrame-in, DataFrame-out functions.
"""

__version__ = "0.1.0"
