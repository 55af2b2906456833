"""A generative label model that combines noisy, correlated votes into a class probability.

As in data programming (Ratner et al., NIPS 2016), the true class is latent, and each labelling
function (LF) votes or abstains with a class-conditional probability. An LF may also depend on one
parent LF, so that correlated votes are not double-counted; these dependencies form a Chow-Liu
forest. Expectation maximisation learns the forest and the probabilities from vote pattern counts.
"""

from dataclasses import dataclass

import numpy as np

from voltweave.llm.linear import sigmoid

_ITERATIONS = 100
# Weight of the majority-vote prior, in documents. Keeps the latent classes aligned with the labels.
_PRIOR_DOCUMENTS = 50
# Two LFs are dependent if their conditional mutual information exceeds this fraction of either
# one's conditional entropy. Weaker correlations are attributed to the class, which would otherwise
# be unidentifiable.
_MIN_DEPENDENCY_STRENGTH = 0.15


def _joint_probabilities(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return smoothed joint probabilities indexed by [class, vote of i, vote of j, i, j]."""
    indicators = (1.0 - votes, 1.0 * votes)
    counts = np.array(
        [[[(a.T * w) @ b for b in indicators] for a in indicators] for w in weights]
    )
    # Smooth with one pseudo-document per class that follows the corpus-wide vote distribution, so
    # that an LF that never votes is not evidence for either class.
    counts += (counts.sum(axis=0) + 1e-3) / (weights.sum() + 4e-3)
    return counts / counts[..., 0, 0].sum()


def _maximum_spanning_forest(joint: np.ndarray, num_docs: int) -> np.ndarray:
    """Return each LF's parent in the forest that maximises conditional mutual information.

    A root is its own parent. Each dependency must also be statistically significant for a sample
    of ``num_docs`` documents.
    """
    priors = joint.sum(axis=(1, 2), keepdims=True)
    independent_joint = (
        joint.sum(axis=1, keepdims=True) * joint.sum(axis=2, keepdims=True) / priors
    )
    mutual_info = (joint * np.log(joint / independent_joint)).sum(axis=(0, 1, 2))
    entropies = mutual_info.diagonal()
    is_strong = mutual_info > _MIN_DEPENDENCY_STRENGTH * np.minimum.outer(
        entropies, entropies
    )
    mutual_info = mutual_info * (
        is_strong & (num_docs * mutual_info > np.log1p(num_docs))
    )
    parents = np.arange(len(mutual_info))
    visited = parents == 0
    while not visited.all():
        edge_weights = np.where(visited[:, None] & ~visited, mutual_info, -np.inf)
        parent, child = np.unravel_index(edge_weights.argmax(), edge_weights.shape)
        parents[child], visited[child] = (
            parent if edge_weights.max() > 0 else child
        ), True
    return parents


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model.

    ``shares`` is the output of ``_joint_probabilities``. In ``parents``, a root LF points to itself.
    """

    shares: np.ndarray
    parents: np.ndarray
    polarities: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        polarities: np.ndarray,
    ) -> "LabelModel":
        """Fit the model to the patterns in ``votes``, weighted by their ``counts``.

        An LF's polarity, +1 or -1, is the class it votes for. ``labels`` is NaN for unlabelled
        patterns, which are initialised from the majority vote.
        """
        probs = majority = np.where(np.isnan(labels), votes @ polarities > 0, labels)
        prior_weight = _PRIOR_DOCUMENTS / (counts.sum() + _PRIOR_DOCUMENTS)
        for _ in range(_ITERATIONS):
            probs = np.where(
                np.isnan(labels),
                (1 - prior_weight) * probs + prior_weight * majority,
                labels,
            )
            joint = _joint_probabilities(votes, np.array([1 - probs, probs]) * counts)
            model = cls(
                joint, _maximum_spanning_forest(joint, counts.sum()), polarities
            )
            probs = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of ``votes``."""
        votes = votes.astype(int)
        lf_indices = np.arange(len(self.parents))
        pairs = (votes[:, self.parents], lf_indices, self.parents)
        priors = self.shares[..., 0, 0].sum(axis=(1, 2))[:, None]
        parent_marginals = self.shares.sum(axis=1)[:, *pairs]
        marginals = np.where(
            self.parents == lf_indices, priors[:, None], parent_marginals
        )
        log_joint = np.log(priors) + np.log(
            self.shares[:, votes, *pairs] / marginals
        ).sum(axis=2)
        return sigmoid(log_joint[1] - log_joint[0])

    def accuracies(self) -> np.ndarray:
        """Return each LF's estimated accuracy when it does not abstain."""
        vote_probs = self.shares[:, 1, 1].diagonal(axis1=1, axis2=2)
        return np.where(
            self.polarities > 0, vote_probs[1], vote_probs[0]
        ) / vote_probs.sum(axis=0)

    def correlations(self) -> np.ndarray:
        """Return the pairwise correlations between LFs, controlling for the class."""
        priors = self.shares.sum(axis=(1, 2))
        marginal_i = self.shares[:, 1].sum(axis=1)
        marginal_j = self.shares[:, :, 1].sum(axis=1)
        covariances = (self.shares[:, 1, 1] - marginal_i * marginal_j / priors).sum(
            axis=0
        )
        std_devs = np.sqrt(covariances.diagonal())
        return covariances / np.outer(std_devs, std_devs)
