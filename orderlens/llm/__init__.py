"""Operators that prepare text for language-model training.

Nothing else in the library imports this subpackage. Every operator takes a
DataFrame and returns one; ``orderlens.llm.jobs`` holds the jobs of
``(spark, data_dir)`` that apply them to whole tables.
"""
