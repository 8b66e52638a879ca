"""Text corpus preparation for language-model training.

Covers cleaning (`substrings`, `near_duplicates`, `quality`, `personal_data`, `secret_scan`,
`decontamination`), mixing (`mixing`), tokenization (`bpe`, `token_files`, `token_alignment`),
vector search (`exact_search`, `approximate_search`) and content verification (`manifest`).
`queries` applies them to a directory of tables.
"""
