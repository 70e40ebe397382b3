"""Jobs and reports, each a function of ``(spark, tables_dir)``: ``keys``,
``histograms``, ``files``, ``load``, ``analytics``, ``approx``, ``graph``,
``similarity``, ``overview`` and ``views``.  ``*_SQL`` constants beside a
report state its result in SQL over the tables registered under their names."""
