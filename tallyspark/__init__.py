"""tallyspark: Spark-native jobs over web access logs, IP geolocation, text corpora,
payroll files and small delimited feeds.

Every operator is a plain function from DataFrames to DataFrames built from Spark's
built-in expressions, so Catalyst can prune columns, push filters into scans, combine
aggregates map-side and pick join strategies at run time.

Layout:

* ``sources``   - readers and writers: text lines, delimited and keyed-JSON files, TSV sinks
* ``functions`` - column-expression builders: the log-line pattern, page rules, tokenizers
* ``operators`` - DataFrame-to-DataFrame operators grouped by subject
* ``plans``     - jobs over a folder of tables, one function per report, plus load jobs
* ``streaming`` - Structured Streaming versions of the ingest and report jobs
"""

__version__ = "0.1.0"
