"""funnelcake: marketing and commerce analytics as Spark DataFrame jobs.

Every job is a function from DataFrames to a DataFrame; nothing in the data
path is collected to the Spark driver.  The sub-packages are:

* ``sources``   -- declared-schema readers for the raw tables and the sinks
                   (table overwrite / append, CSV export).
* ``functions`` -- column expressions: URL parameters, channel rules, text
                   measures, safe casts.
* ``operators`` -- reusable DataFrame operators: association rules, Markov
                   removal effects, correlation tables, column profiles,
                   ordered concatenation, top-k per group.
* ``plans``     -- the domain jobs (event sources, attribution, deal credit,
                   RFM, baskets, reviews, e-mail text, data quality, leads,
                   bot models, campaign lift), each with a ``*_query(spark,
                   root)`` entry that reads the raw tables under ``root``.
* ``streaming`` -- the same jobs run continuously with Structured Streaming.
"""

__version__ = "0.1.0"
