"""Operators for preparing language-model training text: near-duplicate joins, packing, sharding,
secret, licence and personal-data scans, language-model scores, quality rules, benchmark
decontamination and tool-call formatting.

Nothing else in the library imports this subpackage.
"""
