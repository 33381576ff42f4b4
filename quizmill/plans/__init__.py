"""Batch jobs. Each reads its inputs, applies operators, writes outputs and returns a result.

Jobs take ``(spark, data_dir)`` and, if they use the question bank, ``bank_dir``. See
:class:`quizmill.sources.workspace.Workspace` for the contents of both directories.
"""
