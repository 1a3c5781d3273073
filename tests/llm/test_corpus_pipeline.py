"""What the whole pipeline leaves of a small corpus."""

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from linkstats.llm.near_duplicates import near_duplicate_classes


def test_pieces_of_clean_and_distinct_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    classes = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    toxic = {r.doc_id for r in spark.read.parquet(f"{folder}/labels.parquet").where("toxic = 1").collect()}
    pieces = corpus_pipeline.run(spark, folder).collect()

    kept = {p.doc_id for p in pieces}
    assert len({classes[i] for i in kept}) == len(kept)
    assert len(kept & toxic) <= len(toxic) / 3  # few labels to learn from here
    assert len(kept) > 0.5 * len(set(classes.values()) - toxic)
    sequences, parts = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        parts[p.doc_id].append(p)
    for filled in sequences.values():
        filled.sort()
        assert all(at == sum(n for _, n in filled[:i]) for i, (at, _) in enumerate(filled)) and sum(n for _, n in filled) <= 2048

    tokens = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    whole = [p for p in pieces if p.start == 0 and p.length == p.doc_tokens][:200]
    same = [len(tokens.encode(texts[p.doc_id] or "", add_special_tokens=False).ids) == p.length - 1 for p in whole]
    assert np.mean(same) > 0.8  # pseudonyms may take another number of tokens
