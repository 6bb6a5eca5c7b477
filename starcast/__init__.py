"""Starcast predicts the star rating a user would give a business, using Apache Spark.

The package has five layers, each built on the ones before it:

* ``functions``: column expressions, such as attribute encoders and sentiment scores.
* ``sources``: reading tables and incoming files, and publishing results.
* ``operators``: DataFrame transformations and models.
* ``plans``: end-to-end batch jobs and reports over a directory of tables.
* ``streaming``: jobs that update results incrementally as rows arrive.
"""

__version__ = "0.1.0"
