"""Preparation of training text at corpus scale.

Near-duplicate detection, benchmark decontamination, toxicity, quality and language
classifiers, secret and licence scans, web archives, source mixing and exact vector search,
each as DataFrame-in, DataFrame-out operators. ``queries`` binds them to a folder of tables.
"""
