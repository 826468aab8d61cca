"""Text corpus preprocessing for language model training.

Operators take a DataFrame and the names of its id and text columns. Unless documented otherwise,
they all handle edge cases the same way:

- Null text is treated as an empty string, and long texts are never truncated.
- Every input row gets a result, including duplicate rows and rows with a null id.
- Empty input produces an empty result with the usual schema.
- Extra columns pass through unchanged. A column with the same name as an output column is replaced.

Operators set ``spark.sql.execution.arrow.maxBytesPerBatch`` to 4 MB unless the session sets it.

Nothing else in jamflow imports this package.
"""

from jamflow.shipping import register_module_by_value

register_module_by_value(__name__)
