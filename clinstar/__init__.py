"""clinstar: hospital feed integration and analytics on Apache Spark.

The package reads patient, encounter, laboratory and appointment feeds,
measures their quality, builds a star-schema warehouse and answers
utilisation questions, all as DataFrame transformations that Catalyst plans
and Spark distributes.

Layout:

* ``sources``   - declared feed schemas, readers, writers and warehouse tables
* ``functions`` - column expressions (check digits, number repair, dates, text)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - jobs that read a feed folder and run one question end to end
* ``streaming`` - Structured Streaming versions of the continuous jobs

``python -m clinstar list`` shows every job; ``python -m clinstar <job>
<folder>`` runs one.
"""

__version__ = "0.1.0"
