"""Every operator takes odd rows and empty tables and keeps all rows."""

from __future__ import annotations

import os

import pytest

from marketstar.llm.byte_bpe import encode_documents
from marketstar.llm.fingerprints import fingerprint_documents
from marketstar.llm.license_scan import scan_licenses
from marketstar.llm.near_duplicates import near_duplicate_groups
from marketstar.llm.personal_data import find_personal_data, mask_personal_data
from marketstar.llm.quality_rules import judge_quality
from marketstar.llm.repeated_passages import remove_repeated_passages
from marketstar.llm.secret_scan import find_secrets
from marketstar.llm.source_mixing import mix_sources
from marketstar.llm.url_filter import judge_urls
from tests.llm.rows import no_documents, odd_documents

OPERATORS = {
    "urls": lambda docs: judge_urls(docs, url="text"),
    "passages": remove_repeated_passages,
    "fingerprints": fingerprint_documents,
    "quality": lambda docs: judge_quality(docs, docs.where("doc_id = 5")),
    "mixing": mix_sources,
    "tokens": lambda docs: encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")),
    "secrets": find_secrets,
    "licenses": scan_licenses,
    "personal data": find_personal_data,
    "masking": mask_personal_data,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_all_come_back(spark, name):
    docs = odd_documents(spark)
    got = OPERATORS[name](docs).collect()
    assert sorted(r.doc_id for r in got) == sorted(r.doc_id for r in docs.collect())


@pytest.mark.parametrize("name", OPERATORS)
def test_an_empty_table_gives_an_empty_result(spark, name):
    assert OPERATORS[name](no_documents(spark)).collect() == []


def test_near_duplicates_give_one_row_for_each_id(spark):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(odd_documents(spark)).collect()}
    assert len(got) == 8
    assert got[1] == (0, 1, True) and got[2] == (0, 2, True) and got[3] == (0, 3, True)
    assert got[4] == (1, 4, True) and got[5][1:] == (5, True) and got[6][1:] == (5, False)
    assert near_duplicate_groups(no_documents(spark)).collect() == []
