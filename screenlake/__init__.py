"""screenlake: Spark jobs for virtual screening (molecular docking) results.

The library loads hydrogen-bond and buried-surface-area analysis files of
screening campaigns, derives receptor/molecule keys from pose names, keeps
each campaign's detail and histogram tables up to date by upsert, and runs
the analyses a screening team asks of those tables.  Everything is written
with the DataFrame API so that Catalyst plans it and the work spreads over
the cluster.

Layout:

- ``functions``  column expressions (pose keys, number checks, line cleanup)
- ``sources``    readers of the input tables and analysis text files, the
                 line rules and parsing, and the versioned campaign store
- ``operators``  DataFrame-to-DataFrame building blocks (current rows,
                 histograms, upserts, size-checked broadcasts, graph solvers)
- ``plans``      the jobs and reports, each a function of
                 ``(spark, tables_dir)`` over the standard input tables
- ``streaming``  Structured Streaming forms of the load and screening jobs
- ``cli``        command-line entry for ``spark-submit`` (load, stream, compact)
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
