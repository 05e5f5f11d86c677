"""Document language identification with a byte-level convolutional network."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.byte_network import ByteNetwork, train_network, split_into_windows
from tallymill.llm.corpus import make_row_udf, unique_column_name, with_struct_fields
from tallymill.llm.sampling import collect_labelled_sample

UNDETERMINED = "und"
MIN_SCORE = 0.5

_IS_LETTER_BYTE = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double>"


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with a few thousand weights, serialized with each task. `network` is None if there was no training data."""

    languages: list[str]
    network: ByteNetwork | None

    def identify(self, text: str | None) -> tuple[str, float]:
        """Return the most likely language and its probability, averaged over all windows weighted by letter count."""
        if self.network is None or not _has_letter(text):
            return UNDETERMINED, 0.0
        windows = split_into_windows(text.lower().encode())
        probabilities = np.average(
            self.network.predict(windows),
            axis=0,
            weights=_IS_LETTER_BYTE[windows].sum(axis=1),
        )
        return self.languages[probabilities.argmax()], min(
            float(probabilities.max()), 1.0
        )


def train_language_model(
    docs: DataFrame,
    *,
    max_rows: int = 20_000,
    max_bytes: int = 16 << 20,
    filters_per_width: int = 12,
    steps: int = 600,
) -> LanguageModel:
    """Train on the `text` and `lang` of a balanced sample of at most `max_rows` documents and `max_bytes` of text.

    Documents with no language label or no letters are ignored. Increase the filters and steps
    when training on many languages.
    """
    labelled = docs.select("text", F.col("lang").alias("label")).filter(
        F.col("text").rlike(r"\p{L}")
    )
    sample = collect_labelled_sample(labelled, max_rows, max_bytes)
    if not sample:
        return LanguageModel([], None)
    languages, class_ids = np.unique(
        [language for _, language in sample], return_inverse=True
    )
    texts = [text.lower().encode() for text, _ in sample]
    network = train_network(
        texts, class_ids, filters_per_width=filters_per_width, steps=steps
    )
    return LanguageModel(languages.tolist(), network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred` and its `score` from 0 to 1, based only on each row's full `text`.

    Null texts and texts with no letters get `und` and 0, as do all texts if the model has no
    languages. Ties are broken by language name. Each row is scored independently, including
    duplicates and very long texts. Existing columns with these two names are overwritten and all
    others are preserved. Empty input returns no rows.
    """
    return with_struct_fields(
        docs, make_row_udf(model.identify, _PREDICTION_SCHEMA)("text")
    )


def filter_identified_documents(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows classified as a known language with a score of at least `min_score`, unchanged.

    Null texts and texts with no letters are dropped. If the model has no languages, all other rows are kept.
    """
    if model.network is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    pred_col = unique_column_name(docs, "_language")
    scored = docs.withColumn(
        pred_col, make_row_udf(model.identify, _PREDICTION_SCHEMA)("text")
    )
    return scored.filter(
        f"{pred_col}.lang_pred <> '{UNDETERMINED}' AND {pred_col}.score >= {min_score}"
    ).drop(pred_col)


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))
