"""End-to-end jobs. Each public job function takes ``(spark, data_dir)``,
reads the input tables it needs from ``data_dir`` and returns its result as a
DataFrame; jobs that also write output put it in a fresh folder below the
session's shared checkpoint folder."""
