"""Text corpus preprocessing for language model training.

The rest of the library doesn't depend on this package. Its operators share these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Operators that add columns overwrite input columns with the same names and preserve all others.
- Empty input produces an empty table with the usual output schema.
"""

from coverbook.session import pickle_module_by_value

pickle_module_by_value(__name__)
