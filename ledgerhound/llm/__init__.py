"""Text preprocessing for language model training: extraction, filtering, deduplication, mixing and formatting.

Operators take and return DataFrames. ``jobs`` applies them to the tables in a data directory. Columns added by an
operator overwrite input columns of the same name; all other columns pass through.
"""

from ledgerhound.plans.execution import pickle_module_by_value

pickle_module_by_value(__name__)
