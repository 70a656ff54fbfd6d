"""Operators that turn crawled text into training data for language models.

Nothing else in the library depends on this package. Unless documented otherwise, operators treat
null text as an empty string, and output columns overwrite input columns of the same name.
"""

from shelfline.operators.chunks import register_module_by_value

register_module_by_value(__name__)
