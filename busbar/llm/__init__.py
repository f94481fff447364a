"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame of documents with an integer `doc_id` and a string `text`. Unless noted otherwise:

- all input rows (including duplicates) and columns are preserved, and output columns are added;
- an output column overwrites any input column of the same name, and no other column names are reserved;
- null text is treated as an empty string, and text is never truncated;
- empty input produces empty output;
- results are independent of input partitioning and row order.

Operators that compare documents with each other trigger Spark jobs eagerly. They checkpoint intermediate
results to `spark.checkpoint.dir`, so only the current step is recomputed if an executor is lost.
"""
