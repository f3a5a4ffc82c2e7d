"""End-to-end jobs. Each takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` and returns the result DataFrame; jobs with side effects
(files, store versions, tables) perform them before returning a read-back."""
