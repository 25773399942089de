"""Score document perplexity with a Kneser-Ney language model to identify atypical text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spokewise.llm.frames import select_id_and_text
from spokewise.llm.kneser_ney import NgramModel, TokenScores

_SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, base_score double, score double, perplexity double"


def score_documents(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Return each row's log10 probability (`score`) and `perplexity` under the model's first class.

    `n_tokens` counts the words plus one end token, so it is 1 for null or empty text. `n_known`
    counts the tokens seen in training. `base_score` is a baseline score from a unigram model with
    add-one smoothing. A model trained on no text gives every token probability 1.
    """
    unigram_denominator = int(model.tokens[0]) + model.vocabulary + 1

    def aggregate_scores(batch: pa.RecordBatch, token_scores: TokenScores) -> dict:
        sum_per_text = token_scores.grams.sum_per_text
        unigram_counts = token_scores.counts[1][:, 0]
        n_tokens = sum_per_text()
        score = sum_per_text(np.log10(token_scores.probabilities[:, 0]))
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": n_tokens,
            "n_known": sum_per_text(unigram_counts > 0).astype(np.int64),
            "base_score": sum_per_text(
                np.log10((unigram_counts + 1) / unigram_denominator)
            ),
            "score": score,
            "perplexity": 10 ** (-score / n_tokens),
        }

    return model.score(select_id_and_text(docs), aggregate_scores, _SCORES_SCHEMA)
