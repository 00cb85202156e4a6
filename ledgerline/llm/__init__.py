"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this subpackage.
"""

from ledgerline.runtime import register_module_by_value

register_module_by_value(__name__)
