"""Text preprocessing for language-model training: filtering, deduplication, mixing, sharding and token files.

Document operators take a DataFrame with an integer `doc_id` column and a string `text` column. Unless
documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- rows with a null `doc_id` cannot be referenced, so reports omit them and filters keep them;
- duplicate rows are reported once per occurrence;
- other columns are ignored, regardless of name, and filters pass them through unchanged;
- empty input produces an empty result with the usual schema.

Intermediate tables are written under `spark.checkpoint.dir`, so losing an executor only reruns its tasks.
Nothing else in the library imports this package.
"""
