"""wearcast: time-to-event prediction from wearable-sensor series, as Spark jobs.

The package turns raw device uploads and a hand-kept deployment registry into
labelled series, builds resampled and lagged features, trains a two-stage
classifier (a binary gate followed by an hours-to-event refiner) and scores
configurations with class-weighted metrics.  Every step is a DataFrame or
Spark ML job; nothing is pulled through the driver.

Layout:

* ``sources``   - table loaders, raw-file readers and writers
* ``functions`` - column expressions (time parsing, labels, paths, formats)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``ml``        - tree learners, the two-stage estimator and tuning
* ``plans``     - named jobs ``(spark, root) -> DataFrame`` over the tables
* ``streaming`` - Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
