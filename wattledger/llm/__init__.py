"""Text corpus preprocessing for LLM training: filtering, deduplication, decontamination and sequence packing.

Unless documented otherwise, each operator takes a DataFrame with an integer `doc_id` and a string `text` and
returns every row with output columns added. An output column overwrites an input column of the same name; all
other columns pass through regardless of name. An empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need the Python dependencies installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
