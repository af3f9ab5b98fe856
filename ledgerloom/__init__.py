"""Lending-data analytics on Spark.

The package turns credit-bureau extracts, deal stores, loan documents and partner
feeds into reports with the DataFrame API, so that every job is planned by
Catalyst and runs distributed:

* ``functions`` - ``Column -> Column`` helpers (dates, histories, amounts, lists,
  decryption, document predicates).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (joins, aggregates,
  windows, ordering, document updates).
* ``sources`` - readers and writers (delimited text, records, part files, JDBC,
  workbooks, dated and sectioned sinks).
* ``plans`` - end-to-end jobs (bureau summary, deal datamart, loan reports,
  partner reports, sheet analytics, user collection).
* ``streaming`` - restartable Structured Streaming versions of the partner jobs.
"""

__version__ = "0.1.0"
