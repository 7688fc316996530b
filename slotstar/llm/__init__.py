"""Text corpus preparation for language-model training: filtering, deduplication, tokenisation and archiving.

Each operator takes a DataFrame of documents (`doc_id`, `text`) or pages (`page_id`, `url`, `html`).
Unless documented otherwise, it returns the same rows with its output columns added. Other columns
pass through, except that an output column overwrites any input column of the same name.
"""
