"""Test that the scoring commands pass their arguments to the right jobs, which are tested separately."""

from unittest.mock import patch

import pytest

from threadlens import cli
from threadlens.errors import SearchPausedError
from threadlens.operators.embeddings import SentenceEncoder

ENCODER_ARGS = ["--encoder", "tests.stand_ins:HashedWordsModel"]


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_run_forwards_encoder_and_time_zone(spark):
    with patch.object(cli, "csv_to_predictions", autospec=True) as mock_job:
        cli.main(
            [
                "run",
                "--csv",
                "in",
                *ENCODER_ARGS,
                "--time-zone",
                "Asia/Tokyo",
                "--output",
                "out",
            ]
        )
    session, input_dir, encoder, output_dir, options, vectors = mock_job.call_args.args
    assert (session, input_dir, output_dir, vectors) == (spark, "in", "out", None)
    assert isinstance(encoder, SentenceEncoder) and options.time_zone == "Asia/Tokyo"


def test_run_does_not_require_vectors_or_encoder():
    with patch.object(cli, "csv_to_predictions", autospec=True) as mock_job:
        cli.main(["run", "--csv", "in", "--output", "out"])
    _, _, encoder, _, _, vectors = mock_job.call_args.args
    assert encoder is None and vectors is None


def test_tune_reports_progress_on_timeout():
    with patch.object(cli.ScoreModelling, "of_table") as mock_of_table:
        mock_of_table.return_value.tune.side_effect = SearchPausedError(
            "the time is up"
        )
        mock_of_table.return_value.search_progress.return_value.count.return_value = 12
        with pytest.raises(SystemExit, match="12 fits are stored"):
            cli.main(["tune", "--features", "in", "--minutes", "2", "--output", "out"])
    mock_of_table.return_value.tune.assert_called_once_with(time_limit=120)


def test_train_and_update_share_state_directory(odd_tables):
    comments_path, vectors_path, feed_path = (
        f"{odd_tables}/{name}.parquet"
        for name in ("forum_comments", "comment_vectors", "comment_feed")
    )
    with patch.object(cli, "RecurringScoring", autospec=True) as mock_job:
        cli.main(
            [
                "train",
                "--comments",
                comments_path,
                "--vectors",
                vectors_path,
                "--output",
                "state",
            ]
        )
        cli.main(["update", "--feed", feed_path, *ENCODER_ARGS, "--output", "state"])
    assert [call.args[1] for call in mock_job.call_args_list] == ["state", "state"]
    comments_df, vectors_df = mock_job.return_value.train.call_args.args
    assert "body" in comments_df.columns and "embedding" in vectors_df.columns
    feed_df, encoder = mock_job.return_value.update.call_args.args
    assert "fetch_id" in feed_df.columns and isinstance(encoder, SentenceEncoder)


@pytest.mark.parametrize(
    ("command", "lacking"),
    [
        (["train", "--comments", "in", *ENCODER_ARGS], "--vectors"),
        (["update", "--feed", "in", "--vectors", "saved"], "--encoder"),
    ],
)
def test_missing_vector_source_fails_before_reading_input(command, lacking):
    with pytest.raises(SystemExit, match=lacking):
        cli.main([*command, "--output", "out"])
