"""Named queries. Each takes ``(spark, folder)``, reads the tables it needs from ``folder`` and returns a
DataFrame; nothing is collected to the driver except where a job prints a small report."""
