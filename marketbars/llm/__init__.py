"""Prepare a text corpus for training language models.

Filtering: `quality`, `urls`, `secret_scan`, `decontamination`.
Deduplication: `simhash`, `substring_dedup`, `suffix_dedup`.
Output: `packing`, `token_files`, `warc`.
`queries` applies each of these to a full table. The remaining modules are shared utilities.

*Documents* are rows with an integer `doc_id` and a `text`; *pages* have `page_id`, `url` and
`html`. The rest of `marketbars` does not import this package, so installations can omit it.
"""
