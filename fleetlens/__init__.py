"""fleetlens: VM and network telemetry analytics on Spark DataFrames.

The package averages metering samples over time windows, enriches them with
the VM inventory, turns switch flow measurements into a bandwidth-weighted
VM traffic graph with one-hop neighbourhood documents, and evaluates firewall
and security-group rules over packet logs, in batch and as Structured
Streaming jobs.

Layout:

* ``sources``   - table readers with declared schemas, the meter store, sinks
* ``functions`` - column expressions (MAC and IPv4 parsing, time helpers)
* ``operators`` - DataFrame-to-DataFrame building blocks
* ``plans``     - end-to-end jobs taking ``(spark, data_root)``
* ``streaming`` - Structured Streaming versions of the continuous jobs
"""

__version__ = "0.1.0"
