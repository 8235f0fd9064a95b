"""Test entity resolution of recordings on synthetic names with known ground truth."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal
from string import ascii_lowercase

from playmart.matching import queries as matching
from playmart.matching.recordings import link_recordings
from tests.samples import make_event, make_events_df, song, make_songs_df
from tests.support import assert_same_rows, run_sql

MENTIONS_SQL = """
SELECT source, artist, title, song_id, count(*) FROM (
    SELECT 'catalogue' AS source, artist_name AS artist, title, song_id FROM staging_songs
    UNION ALL
    SELECT 'log', artist, song, NULL FROM staging_events WHERE page = 'NextSong')
WHERE trim(artist, ' ') != '' AND trim(title, ' ') != ''
GROUP BY ALL
"""


def generate_music_library(rng: random.Random) -> tuple[list[dict], list[dict], dict]:
    """Generate catalogue records, plays and the ground-truth recording per ``(artist, title)``."""
    records, plays, ground_truth = [], [], {}

    def make_name() -> str:
        return " ".join(
            "".join(rng.choices(ascii_lowercase, k=7)) for _ in range(2)
        ).title()

    def add_typo(text: str) -> str:
        pos = rng.randrange(len(text))
        return text[:pos] + rng.choice(["", "^", "q" + text[pos]]) + text[pos + 1 :]

    def add_mention(
        recording_id: str, artist: str, title: str, seconds: int, in_catalogue: bool
    ) -> None:
        ground_truth[artist, title] = recording_id
        if in_catalogue:
            fields = {
                "song_id": f"S{len(records)}",
                "artist_name": artist,
                "title": title,
            }
            records.append(song(**fields, duration=Decimal(seconds)))
        else:
            plays.append(make_event(artist=artist, song=title, length=f"{seconds}.25"))

    artists = [make_name() for _ in range(20)]
    for i in range(150):
        artist, title, seconds = (
            rng.choice(artists),
            make_name(),
            rng.randrange(100, 400),
        )
        recording_id = str(i)
        add_mention(recording_id, artist, title, seconds, in_catalogue=True)
        add_mention(recording_id, artist, title, seconds, in_catalogue=False)
        add_mention(
            recording_id,
            f"{artist} feat. {make_name()}",
            f"{title} (2011 Remaster)",
            seconds + 2,
            True,
        )
        add_mention(
            recording_id,
            f" {artist.upper()}",
            title.replace("e", "é"),
            seconds,
            in_catalogue=False,
        )
        add_mention(recording_id, artist, add_typo(title), seconds, in_catalogue=False)
        add_mention(recording_id, add_typo(artist), title, seconds, in_catalogue=False)
        # Add distinct recordings with nearly identical titles.
        for suffix in ("(Live)", "Pt. 1", "Pt. 2"):
            add_mention(
                f"{i} {suffix}",
                artist,
                f"{title} {suffix}",
                rng.randrange(100, 400),
                True,
            )
    return records, plays, ground_truth


def test_links_name_variants_but_not_distinct_recordings(spark):
    records, plays, ground_truth = generate_music_library(random.Random(11))
    rows = link_recordings(
        make_events_df(spark, plays), make_songs_df(spark, records)
    ).collect()
    predicted_by_true_id = defaultdict(set)
    true_by_predicted_id = defaultdict(set)
    for row in rows:
        predicted_by_true_id[ground_truth[row.artist, row.title]].add(row.recording_id)
        true_by_predicted_id[row.recording_id].add(ground_truth[row.artist, row.title])
    false_splits = sum(
        len(predicted_ids) > 1 for predicted_ids in predicted_by_true_id.values()
    )
    false_merges = sum(len(true_ids) > 1 for true_ids in true_by_predicted_id.values())
    assert len(predicted_by_true_id) == 600 and false_splits <= 3 and false_merges <= 3
    assert not any(
        "Remaster" in row.recording_title or "^" in row.recording_title for row in rows
    )


def test_matching_names_with_different_durations_are_not_linked(spark):
    records = [
        song(song_id="long", title="Ölüthügré", duration=Decimal(272)),
        song(song_id="short", title="Oluthugre", duration=Decimal(105)),
    ]
    plays = [make_event(song="OLUTHUGRE", length="273.2")] * 2 + [
        make_event(song="oluthugre", length="")
    ]
    linked_df = link_recordings(
        make_events_df(spark, plays), make_songs_df(spark, records)
    )
    expected = dict.fromkeys(["Ölüthügré", "OLUTHUGRE", "oluthugre"], "long")
    assert dict(linked_df.select("title", "recording_id").collect()) == expected | {
        "Oluthugre": "short"
    }


def test_every_mention_maps_to_exactly_one_recording(spark, folder):
    rows = matching.link_same_recordings(spark, folder).collect()
    assert_same_rows([row[:5] for row in rows], run_sql(folder, MENTIONS_SQL)[1])
    catalogue_links = {
        (row.song_id, row.recording_id) for row in rows if row.source == "catalogue"
    }
    recording_by_song = dict(catalogue_links)
    assert len(recording_by_song) == len(catalogue_links)
    assert all(
        recording_by_song[recording_id] == recording_id
        for recording_id in recording_by_song.values()
    )
