"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. All its operators follow the same rules:

* Null text is treated as an empty string, and long texts are never truncated.
* Input columns are preserved, unless overwritten by an output column of the same name.
* Duplicate rows produce identical results, and empty input produces an empty DataFrame with the usual schema.
* Data that must survive executor loss is written to the shared directory set in ``spark.checkpoint.dir``.
"""
