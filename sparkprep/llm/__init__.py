"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with a string `text` column. Those that identify or compare documents also need an
integer `doc_id`. Per-document operators add their columns to the input, overwriting any with the same name.
"""

from sparkprep.filesystem import register_pickle_by_value

register_pickle_by_value(__name__)
