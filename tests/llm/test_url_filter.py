"""Tests for URL filtering. All URLs are synthetic."""

import random
import re
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from pedalcast.llm import queries, queries_sql
from pedalcast.llm.url_filter import (
    VOCABULARY,
    Rule,
    Term,
    classify_urls,
    parse_vocabulary,
)
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows, create_df

BLOCKED_URLS = """
    bestpornvideos.test/latest hentaihub.test/gallery/7 livecamgirls.test/ xxx-clips.test/hd tube.test/tag/milf
    mysexchat.test/rooms board.test/nsfw/top city-escorts.test/adult-services pics.test/sexy-nude-models
    meet.test/adult-dating/hookups stream.test/naked-webcams read.test/free-erotica luckycasino.test/freespins
    spin.test/no-deposit-bonus-codes play.test/slots/jackpot-city cards.test/poker-and-blackjack
    tips.test/football-betting-odds megasportsbook.test/promo draw.test/lottery-jackpot meds.test/buy-viagra
    rx.test/cheap-cialis shop.test/pharmacy/diet-pills cash.test/payday-loans luxe.test/cheap-replica-watches
    soft.test/editor-keygen files.test/warez/apps get.test/cracked-games-torrent themes.test/nulled/download
    apps.test/office-crack-free-download seo.test/buy-backlinks hotsingles.test/tonight coins.test/double-your-money
""".split()
ALLOWED_URLS = """
    essex.test/council/bins sussex.test/study middlesex.test/cricket clinic.test/find-a-specialist
    health.test/sex-education school.test/adult-learning/free-courses stars.test/naked-eye-planets
    lab.test/carbon-dating cars.test/ford-escort-1975 films.test/casino-royale-review hr.test/annual-bonus-policy
    travel.test/cheap-flights hardware.test/memory-slots build.test/repair-a-crack-in-plaster river.test/torrent
    linux.test/free-download/iso mail.test/help/spam-filter town.test/pharmacy-opening-hours museum.test/replica-ship
    news.test/booker-prize-winner shop.test/track-your-order farm.test/buy-free-range bank.test/student-loans
    learn.test/alphabet-for-kids ski.test/webcams words.test/better-between-tibet maths.test/odds-and-evens
    music.test/album/bonus-tracks art.test/the-nude-in-painting docs.test/ssh-keygen sport.test/super-bowl-xxxii
""".split()


def run_url_filter(spark, urls, *columns: str, **options) -> dict:
    return {
        url: tuple(values)
        for url, *values in collect_sorted_rows(
            classify_urls(create_pages_df(spark, urls), **options), "url", *columns
        )
    }


def create_pages_df(spark, urls):
    return create_df(spark, zip(urls), "url string")


def test_query_matches_sql(spark, tables):
    assert_same_rows(
        queries.url_filtering(spark, tables.folder),
        tables.query(queries_sql.URL_VERDICTS_SQL),
    )


def test_extracts_host_and_path(spark):
    expected = {
        "HTTP://WWW.Éx.Example.NET:80/A/b?c=/d#e": ("www.Éx.example.net:80", "/A/b"),
        "x://a.test?next=http://b.test/p": ("a.test", ""),
        "://a.test#/p": ("a.test", ""),
        "file:///line\nbreak": ("", "/line\nbreak"),
        "a.test/p": ("", ""),
        "": ("", ""),
        None: ("", ""),
    }
    assert run_url_filter(spark, expected, "host", "path") == expected


def test_longest_matching_rule_overrides_term_matches(spark):
    expected = {
        "http://example.org/en/12": ("example.org/en/1", "block"),
        "http://a.b.EXAMPLE.org/es/": ("example.org/es/", "block"),
        "http://example.org/ES/": ("org/", "allow"),
        "http://notexample.org/es/xxx": ("org/", "allow"),
        "http://org/": ("org/", "allow"),
        "http://example.org": (None, "allow"),
        "http://example.borg/xxx": (None, "block"),
        "http://example.com/de/1": ("com/de/", "block"),
        "http://example.com/de": (None, "allow"),
    }
    assert (
        run_url_filter(spark, expected, "rule", "verdict", rules=queries.URL_RULES)
        == expected
    )


def test_rule_length_ties_prefer_longer_host_then_block(spark):
    rules = [
        Rule("block", "test", "/ab"),
        Rule("allow", "a.test", "/"),
        Rule("allow", "test", "/ab"),
    ]
    expected = {
        "x://a.test/ab": ("a.test/", "allow"),
        "x://b.test/ab": ("test/ab", "block"),
    }
    assert run_url_filter(spark, expected, "rule", "verdict", rules=rules) == expected
    with pytest.raises(ValueError, match="allow or block"):
        classify_urls(create_pages_df(spark, []), [Rule("maybe", "test", "/")])


def test_blocks_on_one_strict_or_two_distinct_soft_terms_at_word_boundaries(spark):
    expected = {
        "http://example.net/WAREZ": (1, 0, "block"),
        "http://example.net/%77arez2": (1, 0, "block"),
        "casino-bonus": (0, 2, "block"),
        "http://casino.example.net/casino?casino": (0, 1, "allow"),
        "http://essex.example.net/alphabet/windows/freeé": (0, 0, "allow"),
        "http://example.net/betting": (0, 1, "allow"),
        "http://example.net/" + "a/" * 100_000 + "keygen": (1, 0, "block"),
    }
    assert (
        run_url_filter(spark, expected, "strict_hits", "soft_hits", "verdict")
        == expected
    )


def test_inflected_forms_count_as_same_term(spark):
    expected = {
        "http://free-bets.example.com/": (0, 2, "block"),
        "http://casinos.example.net/bonuses": (0, 2, "block"),
        "http://example.net/cheapest-pill": (0, 2, "block"),
        "http://example.net/keygens": (1, 0, "block"),
        "http://example.net/tracks/track-1": (0, 1, "allow"),
        "http://example.net/alphabets/twins": (0, 0, "allow"),
    }
    assert (
        run_url_filter(spark, expected, "strict_hits", "soft_hits", "verdict")
        == expected
    )


def test_uses_term_weights_from_vocabulary(spark):
    vocabulary = [Term(["Get-Rich"], 0.75), Term(["rich"], 0.125), Term(["now"], 0.125)]
    expected = {"get-rich": (0.875, "allow"), "get-rich-now": (1.0, "block")}
    assert (
        run_url_filter(spark, expected, "term_weight", "verdict", vocabulary=vocabulary)
        == expected
    )
    assert run_url_filter(spark, ["xxx"], "verdict", vocabulary=[]) == {
        "xxx": ("allow",)
    }


def test_handles_duplicate_rows_extra_columns_and_empty_input(spark):
    result = classify_urls(
        with_conflicting_columns(create_pages_df(spark, ["x://a/xxx"] * 2)).withColumn(
            "Verdict", F.lit(7)
        )
    )
    assert collect_sorted_rows(result, "verdict") == [("block",)] * 2
    assert_conflicting_columns_preserved(result)
    assert classify_urls(create_pages_df(spark, [])).isEmpty()


def test_allows_common_words_and_matches_unambiguous_terms_as_substrings(spark):
    expected = {
        "http://example.net/nobel-prize-winners": ("allow",),
        "http://example.net/free-range-farm-eggs": ("allow",),
        "http://example.net/track-and-field/winners": ("allow",),
        "http://freeporn.example.net": ("block",),
        "http://onlinecasino.example.net/bestbonus": ("block",),
    }
    assert run_url_filter(spark, expected, "verdict") == expected


def test_precision_and_recall_on_labelled_urls(spark):
    blocked = {
        url
        for url, (verdict,) in run_url_filter(
            spark, BLOCKED_URLS + ALLOWED_URLS, "verdict"
        ).items()
        if verdict == "block"
    }
    true_positives = len(blocked & set(BLOCKED_URLS))
    assert (
        true_positives / len(blocked) > 0.95
        and true_positives / len(BLOCKED_URLS) > 0.9
    )


def test_automaton_matches_per_term_regex_search(spark):
    def compute_expected_hits(url: str) -> tuple:
        def matches_term(term: Term) -> bool:
            pattern = "|".join(term.forms)
            return bool(
                re.search(
                    pattern if term.anywhere else rf"(?<![a-zé])({pattern})(?![a-zé])",
                    unquote(url).lower(),
                )
            )

        weights = [term.weight for term in VOCABULARY if matches_term(term)]
        return weights.count(1), len(weights) - weights.count(1), sum(weights)

    rng = random.Random(0)
    forms = [form for term in VOCABULARY for form in term.forms]
    separators = ["", "", "-", "/", "s", "É", "7", "%2F", "%41"]
    urls = {
        "".join(
            rng.choice(forms) + rng.choice(separators) for _ in range(rng.randrange(6))
        )
        for _ in range(1500)
    }
    expected = {url: compute_expected_hits(url) for url in urls}
    assert (
        run_url_filter(spark, urls, "strict_hits", "soft_hits", "term_weight")
        == expected
    )


def test_job_reads_vocabulary_from_file(spark, tiny_tables, tmp_path):
    (tmp_path / "terms.txt").write_text(
        "# Made up.\n\n0.5 anywhere xampl\n0.5 word http https  # Either scheme.\n"
    )
    result = queries.url_filtering(
        spark, tiny_tables.folder, str(tmp_path / "terms.txt")
    )
    assert collect_sorted_rows(
        result.filter("rule IS NULL AND host LIKE '%example%'")
        .select("verdict")
        .distinct()
    ) == [("block",)]
    with pytest.raises(ValueError, match="boundary rule"):
        parse_vocabulary("0.5 casino")
