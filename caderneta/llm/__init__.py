"""Text preprocessing for language model training: extraction, filtering, deduplication, scoring and tokenization.

The subpackage builds on the library's shared helpers. Nothing else in the library depends on it.
"""

from caderneta.operators.execution import register_pickle_by_value

register_pickle_by_value(__name__)
