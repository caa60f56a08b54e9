"""cadenza: a music app's JSON logs and song catalog turned into a star schema
and analysed with Spark DataFrames.

Runnable jobs live in ``cadenza.jobs`` (functions of ``(spark, data_dir)``);
the ``DataFrame -> DataFrame`` logic they compose lives in ``cadenza.plans``,
``cadenza.operators``, ``cadenza.sources`` and ``cadenza.streaming``.
"""
