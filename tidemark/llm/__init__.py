"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer `doc_id` and a `text` column, and follow these rules:

- Null text is treated as empty, and text is never truncated.
- `doc_id` is the primary key. Rows with a null id are dropped, and rows that share an id are
  deduplicated deterministically.
- Extra columns are ignored, so their names cannot collide with an operator's own columns.
- Empty input produces empty output.
"""

from pyspark import cloudpickle

import tidemark

# Pickle task functions and their helpers by value, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(tidemark)
