"""replaywatch: request/response commit-log analytics on Apache Spark.

Every call an application serves logs a REQUEST record and, once it succeeds, a
RESPONSE record under the same correlation key. replaywatch groups the records
of each key into sessions, finds requests that lie near a one-record session
(a call whose response is missing or late) and turns them into replay and alert
feeds. Around that core it offers ingest and export of raw topic records,
latency pairing, SLA reports, log audits and Structured Streaming jobs.

All work is expressed with DataFrame operations so that Catalyst plans it and
the executors run it; no table is collected to the Spark driver.
"""

__version__ = "0.1.0"
