"""Named jobs, one function per job, each taking ``(spark, data_dir)`` plus keyword parameters.

Modules: ``images`` (cleaning and versioning), ``predictions`` (logged
prediction quality), ``telemetry`` (training logs), ``models`` (saved-model
inspection), ``scoring`` (inference and features), ``training`` (training
runs), ``pixels`` and ``similarity`` (pixel statistics and search).
"""
