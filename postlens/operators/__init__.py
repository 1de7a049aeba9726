"""DataFrame -> DataFrame transformations. They take batch or streaming input wherever Spark allows."""
