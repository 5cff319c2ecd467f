"""Text preprocessing for language model training: filtering, deduplication, scrubbing, packing and archiving.

Operators take a DataFrame of documents with a `text` column, plus `doc_id` where a row identifier is needed.
Other columns pass through unchanged unless an output column of the same name overwrites them.
"""
