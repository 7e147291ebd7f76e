"""Tests that the random forest training sample is computed only once."""

from calibrant.models import text_classifier
from calibrant.operators.labels import LabelDictionary


def test_training_sample_does_not_rescan_source_documents(table, monkeypatch):
    rows = [
        (doc_id, f"topic{doc_id % 2} word{doc_id % 7}", "ab"[doc_id % 2])
        for doc_id in range(60)
    ]
    documents_df = table("id int, text string, label string", rows)
    input_files = []
    original_with_cuts = text_classifier._with_cuts

    def with_cuts_spy(vocabulary, sample_df, *args):
        input_files.append(sample_df.inputFiles())
        return original_with_cuts(vocabulary, sample_df, *args)

    monkeypatch.setattr(text_classifier, "_with_cuts", with_cuts_spy)
    labels = LabelDictionary.of(["a", "b"])
    corpus = text_classifier.TrainingCorpus(
        documents_df, "id", "text", "label", labels, max_fit_rows=20
    )
    assert input_files == [[]]
    assert (corpus.n_documents, corpus.rows.count(), corpus.class_sizes) == (
        60,
        20,
        {0: 10, 1: 10},
    )
