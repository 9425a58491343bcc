"""Jobs composed from the operators: the customer feed, the weather feed
and topic monitoring.  Every job takes (spark, tables_dir, ...) and
returns a DataFrame; jobs that write do so under the session's shared
folder (``spark.checkpoint.dir``) and return what they read back."""
