"""Preparing text corpora for language-model training.

Each module holds one operator on plain DataFrames: toxicity and quality
scores, secret scans, sharding, calibrated quality rules, benchmark
decontamination, chat formatting, near-duplicate removal, line removal and
sequence packing.  ``reports`` applies them to the tables of one folder.

The tables they read are ``documents`` (``doc_id``, ``text``, ``lang``,
``source``, ``n_chars``), ``labels`` (``doc_id``, ``quality``, ``toxic``),
``benchmark`` (``item_id``, ``text``) and ``conversations`` (``conv_id``,
``turn``, ``role``, ``text``).
"""
