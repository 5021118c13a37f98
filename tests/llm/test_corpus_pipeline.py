"""Test that packed sequences reflect every pipeline stage. The insults and password are synthetic."""

from collections import defaultdict
from itertools import cycle

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from grandlivre.llm.reports import PACKING_TOKENIZER
from grandlivre.llm.tokenization import resolve_tokenizer_path
from tests.helpers import make_df
from tests.llm.corpus import documents, generate_prose, with_conflicting_columns


def get_packed_ids(spark, folder, rows, labels):
    sources = cycle(["web", "books", None])
    docs_df = documents(
        spark, [(doc_id, text, None, next(sources)) for doc_id, text in rows]
    )
    docs_df = with_conflicting_columns(docs_df, "toxicity", "kept", "ids")
    docs_df.write.parquet(f"{folder}/documents.parquet")
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    token_ids_by_doc = defaultdict(list)
    for row in (
        corpus_pipeline.run_pipeline(spark, str(folder)).orderBy("start").collect()
    ):
        token_ids_by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    return token_ids_by_doc


def test_deduplicates_filters_toxicity_and_redacts_secrets(spark, tmp_path):
    clean_docs = {doc_id: generate_prose(180, doc_id) for doc_id in range(60)} | {
        60: None,
        61: "",
        None: "No id.",
    }
    toxic_docs = {
        doc_id: f"{generate_prose(40, doc_id)} You idiot." for doc_id in range(100, 120)
    }
    dirty_docs = {
        200: clean_docs[1],
        201: clean_docs[2] + " One more.",
        202: f"{generate_prose(99, 'own')} {generate_prose(63, 3)}",
        203: "Log in with password=made-up-value now.",
        204: f"{generate_prose(900, 'unlabelled')} Idiot!",
    }
    labels = [(doc_id, int(doc_id in toxic_docs)) for doc_id in clean_docs | toxic_docs]
    rows = [*(clean_docs | toxic_docs | dirty_docs).items(), (5, clean_docs[5])]

    expected_docs = clean_docs | {
        202: generate_prose(99, "own"),
        203: "Log in with <ASSIGN> now.",
    }
    encode = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER)).encode
    expected = {
        doc_id: encode(text or "").ids + [1] for doc_id, text in expected_docs.items()
    }
    assert get_packed_ids(spark, tmp_path, rows, labels) == expected


def test_empty_tables(spark, tmp_path):
    assert get_packed_ids(spark, tmp_path, [], []) == {}
