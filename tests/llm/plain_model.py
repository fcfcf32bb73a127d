"""Reference implementation of the textbook Kneser-Ney recursion, operating on raw words."""

import math
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise

import numpy as np

from vacancylake.llm.kneser_ney import discounts

START, END = b" ", b""


def byte_pairs(word):
    return pairwise(b" " + re.sub(rb"\d", b"0", word) + b" ")


class ReferenceModel:
    def __init__(self, order, texts):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.followers = defaultdict(Counter)
        self.discounts = {}
        self.totals = Counter()
        self.freed = Counter()
        for length in range(order, 0, -1):
            self.discounts[length] = (0, *discounts(Counter(counts.values())))
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[length][min(count, 3)]
            counts = Counter(ngram[1:] for ngram in counts)
        self.byte_pairs = Counter(
            pair for word in self.followers[()] for pair in byte_pairs(word)
        )
        self.first_bytes = Counter(first for first, _ in self.byte_pairs.elements())
        self.byte_total = self.first_bytes.total()
        self.log_probability = cache(self.log_probability)

    def grams(self, text):
        words = (text or "").encode().split()
        tokens = [START] * (self.order - 1) + words + [END]
        return (
            [tuple(tokens[n : n + self.order]) for n in range(len(words) + 1)]
            if words
            else []
        )

    def spelling(self, word):
        def bigram_probability(first, second):
            prior = 256 * (self.first_bytes[second] + 1) / (self.byte_total + 256)
            return (self.byte_pairs[first, second] + prior) / (
                self.first_bytes[first] + 256
            )

        return sum(math.log(bigram_probability(*pair)) for pair in byte_pairs(word))

    def log_probability(self, ngram):
        context, word = ngram[:-1], ngram[-1]
        log_lower_order = (
            self.log_probability(ngram[1:]) if context else self.spelling(word)
        )
        if not self.totals[context]:
            return log_lower_order
        count = self.followers[context][word]
        log_backoff = math.log(self.freed[context]) + log_lower_order
        log_discounted = (
            math.log(count - self.discounts[len(ngram)][min(count, 3)])
            if count
            else -math.inf
        )
        return np.logaddexp(log_discounted, log_backoff) - math.log(
            self.totals[context]
        )

    def scores(self, text):
        """Return the entropy, token count, repetition ratio and context gain of a non-blank text."""
        ngrams, seen, repeats = self.grams(text), set(), 0
        for ngram in ngrams:
            repeats += ngram[-1] == ngram[-2] or ngram in seen
            seen.add(ngram)
        log_prob, unigram_log_prob = (
            sum(self.log_probability(ngram[start:]) for ngram in ngrams)
            for start in (0, -1)
        )
        return (
            -log_prob / len(ngrams),
            len(ngrams),
            repeats / len(ngrams),
            (log_prob - unigram_log_prob) / len(ngrams),
        )
