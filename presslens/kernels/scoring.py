"""Score a block of examples with a linear model."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def add_up(examples: pa.Table, model: pa.Table) -> pa.Table:
    """Replace ``features`` with ``log_scores``, each example's sum of feature weights per class.

    The model has one row per ``feature``, with its ``classes`` and their ``weights``.
    """
    features = examples["features"].combine_chunks()
    example_indices = pc.list_parent_indices(features).to_numpy()
    vocab = model["feature"].combine_chunks()
    unknown_index = len(model)
    feature_indices = (
        pc.index_in(features.flatten(), vocab).fill_null(unknown_index).to_numpy()
    )

    class_lists = model["classes"].combine_chunks()
    model_rows = pc.list_parent_indices(class_lists).to_numpy()
    classes = class_lists.flatten().dictionary_encode()
    weights = model["weights"].combine_chunks().flatten().to_numpy()

    n_examples = len(examples)
    n_classes = len(classes.dictionary)
    scores = np.zeros((n_examples, n_classes))
    for class_id in range(n_classes):
        class_mask = classes.indices.to_numpy() == class_id
        class_weights = np.bincount(
            model_rows[class_mask], weights[class_mask], unknown_index + 1
        )
        scores[:, class_id] = np.bincount(
            example_indices, class_weights[feature_indices], n_examples
        )

    log_scores = pa.MapArray.from_arrays(
        pa.array(np.arange(n_examples + 1) * n_classes, pa.int32()),
        classes.dictionary.take(np.tile(np.arange(n_classes), n_examples)),
        pa.array(scores.ravel()),
    )
    return examples.drop_columns("features").append_column("log_scores", log_scores)
