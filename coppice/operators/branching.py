"""Choosing Gini splits for binned points, a whole level of a tree at a time. This runs inside tasks."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_SPLIT = -1

# A decrease in impurity below this is a rounding error.
_MIN_GAIN = 1e-15
_MAX_SLOTS_PER_KEY = 16
_MAX_COUNTERS_PER_KEY = 2

# Dropping the points that have reached a leaf copies all the others, so it waits until they are this share.
_MAX_INACTIVE_FRACTION = 0.2


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and each key's position among them. Only sparse keys need sorting."""
    bound = keys.max(initial=0) + 1
    if bound > _MAX_SLOTS_PER_KEY * len(keys):
        return np.unique(keys, return_inverse=True)
    present = np.zeros(bound, bool)
    positions = np.empty(bound, np.intp)
    present[keys] = True
    distinct = np.flatnonzero(present)
    positions[distinct] = np.arange(len(distinct))
    return distinct, positions.take(keys)


def weighted_purity(counts: np.ndarray) -> np.ndarray:
    """For each column of weights by class, its weight less its weighted Gini impurity."""
    return np.einsum("ij,ij->j", counts, counts) / np.maximum(counts.sum(axis=0), 1)


@dataclass(frozen=True, eq=False)
class WeightedPoints:
    """Weighted points on their way down a tree. A point's bins lie in ``bins`` from its entry of ``starts`` on."""

    bins: np.ndarray
    starts: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    nodes: np.ndarray

    @classmethod
    def at_root(
        cls, bins: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> WeightedPoints:
        """Those rows of ``bins`` that have any weight."""
        rows = np.flatnonzero(weights)
        labels = labels[rows].astype(np.intp)
        weights = weights[rows].astype(float)
        return cls(bins, rows * bins.shape[1], labels, weights, np.zeros_like(rows))

    def where(self, wanted: np.ndarray) -> WeightedPoints:
        """The points at the ``wanted`` nodes of their level."""
        if wanted.all():
            return self
        rows = np.flatnonzero(wanted.take(self.nodes))
        return WeightedPoints(
            self.bins,
            *(
                own.take(rows)
                for own in (self.starts, self.labels, self.weights, self.nodes)
            ),
        )

    def bins_of(self, feature: np.ndarray) -> np.ndarray:
        """Each point's bin in the feature that is given for its node."""
        places = feature.take(self.nodes)
        places += self.starts
        return self.bins.take(places)

    def moved(
        self, feature: np.ndarray, cut: np.ndarray, targets: np.ndarray
    ) -> WeightedPoints:
        """The points after one test each. ``targets`` has a row per node: where its low and its high points go."""
        sides = self.nodes + self.nodes
        sides += self.bins_of(feature) > cut.astype(self.bins.dtype).take(self.nodes)
        return replace(self, nodes=targets.take(sides))

    def below(self, feature: np.ndarray, cut: np.ndarray) -> WeightedPoints:
        """The points one level down, where the children of the i-th split are the nodes 2i and 2i + 1."""
        is_split = feature != NO_SPLIT
        return self.where(is_split).moved(
            feature, cut, 2 * np.cumsum(is_split)[:, None] - [2, 1]
        )


@dataclass(frozen=True)
class Splitter:
    """How nodes are split. A level is ``(feature, cut, counts)``: bins up to ``cut`` go low; counts are by class."""

    num_features: int
    num_bins: int
    num_classes: int

    def tried(self, draw: np.random.Generator, num_nodes: int) -> np.ndarray:
        """The features that each node tries, in one row per try."""
        shuffled = draw.random((num_nodes, self.num_features)).argsort(axis=1)
        return shuffled[:, : math.ceil(math.sqrt(self.num_features))].T.copy()

    def keys(self, points: WeightedPoints, feature: np.ndarray) -> np.ndarray:
        """Each point's node and bin as one number."""
        keys = points.nodes * self.num_bins
        keys += points.bins_of(feature)
        return keys

    def by_class(
        self, slots: np.ndarray, num_slots: int, labels: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """The weight in each slot, in one row per class."""
        counters = labels * num_slots
        counters += slots
        return np.bincount(counters, weights, self.num_classes * num_slots).reshape(
            self.num_classes, num_slots
        )

    def histogram(
        self, keys: np.ndarray, labels: np.ndarray, weights: np.ndarray, num_nodes: int
    ) -> tuple:
        """The distinct keys in order, and their weights by class. Dense keys are counted without ranking them."""
        num_slots = num_nodes * self.num_bins
        if num_slots * self.num_classes > _MAX_COUNTERS_PER_KEY * len(keys):
            keys, slots = factorize_keys(keys)
            return keys, self.by_class(slots, len(keys), labels, weights)
        counts = self.by_class(keys, num_slots, labels, weights)
        keys = np.flatnonzero(counts.sum(axis=0) > 0)
        return keys, counts.take(keys, axis=1)

    def histograms(self, points: WeightedPoints, tried: np.ndarray) -> Iterator[tuple]:
        """The histogram of each try."""
        return (
            self.histogram(
                self.keys(points, own), points.labels, points.weights, len(own)
            )
            for own in tried
        )

    def best_splits(
        self, tried: np.ndarray, tallies: Iterable[Sequence], counts: np.ndarray
    ) -> tuple:
        """The level that lowers impurity most, given the ``(keys, labels, weights)`` of each try."""
        feature, cut, _ = self._choose(
            tried,
            (self.histogram(*tally, counts.shape[1]) for tally in tallies),
            counts,
        )
        return feature, cut, counts

    def _choose(
        self, tried: np.ndarray, histograms: Iterable[tuple], counts: np.ndarray
    ) -> tuple:
        """The feature, the cut and the low child's counts for the nodes of ``counts``. Later nodes are ignored."""
        feature = np.full(counts.shape[1], NO_SPLIT)
        cut = np.zeros(counts.shape[1], np.int32)
        best = weighted_purity(counts) + _MIN_GAIN * counts.sum(axis=0)
        low_counts = np.zeros_like(counts)
        for candidate, (keys, low) in zip(tried, histograms, strict=True):
            if not (num_keys := np.searchsorted(keys, len(feature) * self.num_bins)):
                break
            keys, low = keys[:num_keys], low[:, :num_keys]
            nodes = keys // self.num_bins
            first = np.flatnonzero(np.diff(nodes, prepend=-1) > 0)
            own = nodes[first]
            lengths = np.diff(first, append=len(keys))
            low[:, first[1:]] -= counts[:, own[:-1]]
            np.cumsum(low, axis=1, out=low)
            scores = weighted_purity(low) + weighted_purity(
                np.repeat(counts[:, own], lengths, axis=1) - low
            )
            # A cut after a node's last bin splits nothing off.
            scores[first + lengths - 1] = 0
            peaks = np.flatnonzero(
                scores == np.repeat(np.maximum.reduceat(scores, first), lengths)
            )
            peaks = peaks[np.searchsorted(peaks, first)]
            peaks = peaks[scores[peaks] > best[own]]
            won = nodes[peaks]
            middle = (keys[peaks] + keys[peaks + 1] - 1) // 2 % self.num_bins
            best[won], feature[won], cut[won], low_counts[:, won] = (
                scores[peaks],
                candidate[won],
                middle,
                low[:, peaks],
            )
        feature[np.count_nonzero(counts, axis=0) < 2] = NO_SPLIT
        return feature, cut, low_counts

    def grow(
        self, points: WeightedPoints, depth: int, draw: np.random.Generator
    ) -> list[tuple]:
        """All levels of a branch with at most ``depth`` splits on a path.

        Only a level's *open* nodes, which hold several classes, are numbered for the points; the other points idle at
        one further node. The counts of children follow from their parent's histogram.
        """

        def open_nodes(counts: np.ndarray) -> np.ndarray:
            return np.flatnonzero(
                (np.count_nonzero(counts, axis=0) > 1) & (len(levels) < depth)
            )

        levels, counts = [], self.by_class(
            points.nodes, 1, points.labels, points.weights
        )
        opened = open_nodes(counts)
        while num_nodes := counts.shape[1]:
            feature = np.full(num_nodes, NO_SPLIT)
            cut = np.zeros(num_nodes, np.int32)
            levels.append((feature, cut, counts))
            if not len(opened):
                break
            with_idle = np.append(opened, 0)
            parents = counts[:, opened]
            tried = self.tried(draw, num_nodes).take(with_idle, axis=1)
            feature[opened], cut[opened], low = self._choose(
                tried, self.histograms(points, tried), parents
            )
            splits = np.flatnonzero(feature[opened] != NO_SPLIT)
            counts = np.stack([low, parents - low], axis=2)[:, splits].reshape(
                self.num_classes, -1
            )
            opened = open_nodes(counts)
            targets = np.full((len(with_idle), 2), len(opened))
            targets[splits[opened // 2], opened % 2] = np.arange(len(opened))
            points = points.moved(feature[with_idle], cut[with_idle], targets)
            if np.count_nonzero(
                points.nodes == len(opened)
            ) > _MAX_INACTIVE_FRACTION * len(points.nodes):
                points = points.where(np.arange(len(opened) + 1) < len(opened))
        return levels
