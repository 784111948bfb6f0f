"""Preparing text corpora for language-model training.

One module per operator: quality grades, toxicity, near-duplicates by SimHash,
benchmark decontamination, sequence packing, language-model scores, URL
filters, page text extraction, WARC archives, document fingerprints, periodic
runs, fill-in-middle texts and passages repeated across documents.
``queries`` applies each of them to the delivered tables.
"""
