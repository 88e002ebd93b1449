"""Exchange clustering: reassign words between classes while the likelihood of a class bigram model improves.

See Martin, Liermann and Ney, "Algorithms for bigram and trigram word clustering" (1998).
"""

import numpy as np

MIN_GAIN = 1e-6


def run_exchange_clustering(
    bigrams: np.ndarray,
    word_count: int,
    class_count: int,
    sweeps: int,
    initial_classes: np.ndarray | None = None,
) -> np.ndarray:
    """Return the class assignment of each symbol in a square matrix of bigram counts.

    The first ``word_count`` symbols are words, in descending order of frequency. Each is moved to its best class until
    convergence, for at most ``sweeps`` passes. The remaining special symbols, such as end-of-text, each get a fixed
    class numbered from ``class_count``. If provided, ``initial_classes`` sets the starting class of every word and the
    fixed class of every special symbol.
    """
    fixed_classes = class_count + np.arange(len(bigrams) - word_count)
    # Seed each class with a top word. With mixed initial classes, a minority language would collapse into one class.
    classes = (
        np.r_[np.minimum(np.arange(word_count), class_count - 1), fixed_classes]
        if initial_classes is None
        else initial_classes.copy()
    )
    total_classes = max(class_count, classes.max(initial=0) + 1)
    class_bigrams = count_class_bigrams(bigrams, classes, total_classes)
    for _ in range(sweeps):
        previous_classes = classes.copy()
        for word, current_class in enumerate(previous_classes[:word_count]):
            right_counts, left_counts = (
                np.bincount(classes, counts, total_classes)
                for counts in (bigrams[word], bigrams[:, word])
            )
            self_count = bigrams[word, word]
            right_counts[current_class] -= self_count
            left_counts[current_class] -= self_count
            _add_word(
                class_bigrams, current_class, -left_counts, -right_counts, -self_count
            )
            gains = _log_likelihood_gains(
                class_bigrams, left_counts, right_counts, self_count
            )[:class_count]
            classes[word] = (
                gains.argmax()
                if gains.max() > gains[current_class] + MIN_GAIN
                else current_class
            )
            _add_word(
                class_bigrams, classes[word], left_counts, right_counts, self_count
            )
        if np.array_equal(previous_classes, classes):
            break
    return classes


def count_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, total_classes: int
) -> np.ndarray:
    """Aggregate symbol bigram counts into class bigram counts."""
    membership = np.eye(total_classes)[classes]
    return membership.T @ bigrams @ membership


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Compute the class-dependent part of the corpus log-likelihood from the output of :func:`count_class_bigrams`."""
    joint_term, left_term, right_term = (
        _n_log_n_delta(0, counts).sum()
        for counts in (
            class_bigrams,
            class_bigrams.sum(axis=1),
            class_bigrams.sum(axis=0),
        )
    )
    return joint_term - left_term - right_term


def neighbour_gains(class_bigrams: np.ndarray, class_count: int) -> np.ndarray:
    """Return the per-neighbour log-likelihood gain of assigning a word to each class, assuming it is rare there.

    Rows are the classes of the preceding word, followed by those of the next word. This is a first-order approximation
    of an exchange step, so it can be applied to any number of rare words at once.
    """
    class_totals = class_bigrams.sum(axis=1) + 1
    smoothed = (
        np.vstack([class_bigrams, class_bigrams.T])
        + np.tile(class_totals / class_totals.sum(), 2)[:, None]
    )
    return np.log(smoothed / class_totals)[:, :class_count]


def _add_word(
    class_bigrams: np.ndarray,
    target_class: int,
    left_counts: np.ndarray,
    right_counts: np.ndarray,
    self_count: float,
) -> None:
    class_bigrams[:, target_class] += left_counts
    class_bigrams[target_class] += right_counts
    class_bigrams[target_class, target_class] += self_count


def _log_likelihood_gains(
    class_bigrams: np.ndarray,
    left_counts: np.ndarray,
    right_counts: np.ndarray,
    self_count: float,
) -> np.ndarray:
    """Return the exact change in log-likelihood from adding a word with these neighbour counts to each class."""
    diagonal = class_bigrams.diagonal()
    row_delta = _n_log_n_delta(class_bigrams, right_counts).sum(
        axis=1
    ) - _n_log_n_delta(diagonal, right_counts)
    column_delta = _n_log_n_delta(class_bigrams.T, left_counts).sum(
        axis=1
    ) - _n_log_n_delta(diagonal, left_counts)
    marginal_delta = _n_log_n_delta(
        class_bigrams.sum(axis=1), right_counts.sum() + self_count
    ) + _n_log_n_delta(class_bigrams.sum(axis=0), left_counts.sum() + self_count)
    return (
        row_delta
        + column_delta
        + _n_log_n_delta(diagonal, right_counts + left_counts + self_count)
        - marginal_delta
    )


def _n_log_n_delta(counts: np.ndarray, increment: np.ndarray | float) -> np.ndarray:
    """Return the change in ``n log n`` when ``increment`` is added to ``counts``."""
    return (counts + increment) * np.log(
        np.maximum(counts + increment, 1)
    ) - counts * np.log(np.maximum(counts, 1))
