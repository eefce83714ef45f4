"""Readers of file exports on files built in the test, with malformed lines."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import zipfile

import pytest

from reelrank.sources.ratings import prepare_dataset, read_archive, read_csv_ratings
from reelrank.sources.tables import SCHEMAS


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="reelrank-src-test-")


def test_read_archive_skips_bad_lines(spark, folder):
    path = os.path.join(folder, "a.zip")
    ratings = "1::10::4::978300760\n2::11::3.5::0\nbad line\n3::x::4::1\n4::12::\n5::13::::7\n6::14::2::5::extra\n"
    movies = "10::Caf\xe9 Society (1999)::Drama|Comedy\n11::No Year::\nxx::Bad::Drama\n"
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("ml/ratings.dat", ratings.encode("latin-1"))
        zf.writestr("ml/movies.dat", movies.encode("latin-1"))
    out = read_archive(spark, path)
    rows = sorted((r.user_id, r.item_id, r.rating, r.rated_at) for r in out.ratings.collect())
    epoch = dt.datetime(1970, 1, 1)
    assert [r[:3] for r in rows] == [(1, 10, 4.0), (2, 11, 3.5), (6, 14, 2.0)]
    assert rows[1][3] == epoch
    assert out.skipped.count() == 4
    assert not any("member=" in file for file in out.ratings.inputFiles())  # the one task that writes would sort every line
    cat = {r.item_id: (r.title, r.genres, r.release_year) for r in out.catalog.collect()}
    assert cat == {10: ("Caf\xe9 Society (1999)", ["Drama", "Comedy"], 1999), 11: ("No Year", [], 1999)}


@pytest.mark.parametrize("header", ["userId,movieId,rating,timestamp", "user_id,movie_id,rating,timestamp"])
def test_read_csv_both_spellings(spark, folder, header):
    path = os.path.join(folder, "r.csv")
    with open(path, "w") as fh:
        fh.write(header + "\n1,10,4.5,978300760\n2,11,,5\nx,12,3,1\n3,,2,1\n")
    rows = sorted((r.user_id, r.item_id, r.rating) for r in read_csv_ratings(spark, path).collect())
    assert rows == [(1, 10, 4.5), (2, 11, None)]


def test_read_csv_fills_absent_columns(spark, folder):
    path = os.path.join(folder, "r.csv")
    with open(path, "w") as fh:
        fh.write("userId,movieId\n1,10\n")
    (row,) = read_csv_ratings(spark, path).collect()
    assert (row.rating, row.rated_at) == (3.0, dt.datetime(1970, 1, 1))
    with open(path, "w") as fh:
        fh.write("userId,rating\n1,3\n")
    with pytest.raises(ValueError):
        read_csv_ratings(spark, path)


def test_prepare_dataset_fails_before_writing(spark, folder):
    movies = spark.createDataFrame([(1, "A")], "item_id long, title string")
    ratings = spark.createDataFrame([(1, 1, 4.0, 5)], SCHEMAS["ratings"])
    out = os.path.join(folder, "prepared")
    with pytest.raises(ValueError):
        prepare_dataset(movies, ratings, out)
    assert not os.path.exists(out)
    movies = spark.createDataFrame([(1, "A", "Drama")], SCHEMAS["movies"])
    ratings = spark.createDataFrame([(1, 1, 4.0, 5), (1, 1, 4.0, 5), (2, None, None, 0)], SCHEMAS["ratings"])
    users = prepare_dataset(movies, ratings, out)
    assert sorted(r.user_id for r in users.collect()) == [1, 2]
    back = spark.read.option("header", True).csv(os.path.join(out, "ratings"))
    assert back.count() == 3 and back.columns == ["user_id", "item_id", "rating", "ts"]


def test_read_dat_files(spark, folder):
    from reelrank.sources.files import read_dat

    with open(os.path.join(folder, "users.dat"), "wb") as fh:
        fh.write("1::F::1::10::48067\n2::M::56::16\n1::M::25::15::55117\nbad\nx::M::1::1::1\n".encode("latin-1"))
    users = read_dat(spark, os.path.join(folder, "users.dat"), "users")
    got = {r.user_id: (r.gender, r.age, r.occupation, r.zip_code) for r in users.rows.collect()}
    # a repeated id keeps its last line; a missing zip code is ''
    assert got == {1: ("M", 25, "15", "55117"), 2: ("M", 56, "16", "")}
    assert users.skipped.count() == 2
    with open(os.path.join(folder, "movies.dat"), "wb") as fh:
        fh.write("1::Toy Story (1995)::Animation|Children's\n2::Cr\xe8me (2001)::\n".encode("latin-1"))
    movies = {r.item_id: (r.title, r.genres, r.release_year) for r in read_dat(spark, os.path.join(folder, "movies.dat"), "movies").rows.collect()}
    assert movies == {1: ("Toy Story (1995)", ["Animation", "Children's"], 1995), 2: ("Cr\xe8me (2001)", [], 2001)}
    with open(os.path.join(folder, "ratings.dat"), "wb") as fh:
        fh.write(b"1::1::5::978300760\n1::2::x::1\n")
    r = read_dat(spark, os.path.join(folder, "ratings.dat"), "ratings")
    assert [(x.user_id, x.item_id, x.rating) for x in r.rows.collect()] == [(1, 1, 5.0)] and r.skipped.count() == 1


def test_read_csv_users_and_movies_defaults(spark, folder):
    from reelrank.sources.files import read_csv_movies, read_csv_users

    with open(os.path.join(folder, "users.csv"), "w") as fh:
        fh.write("user_id,gender\n1,F\nz,M\n")
    (u,) = read_csv_users(spark, os.path.join(folder, "users.csv")).collect()
    assert (u.user_id, u.gender, u.age, u.occupation, u.zip_code) == (1, "F", 25, "other", "")
    with open(os.path.join(folder, "movies.csv"), "w") as fh:
        fh.write('movieId,title,genres\n1,"Heat, The (1995)",Action|Crime\n2,"No Year",\n')
    movies = {r.item_id: (r.title, r.genres, r.release_year) for r in read_csv_movies(spark, os.path.join(folder, "movies.csv")).collect()}
    assert movies == {1: ("Heat, The (1995)", ["Action", "Crime"], 1995), 2: ("No Year", [], 1999)}
    with open(os.path.join(folder, "movies2.csv"), "w") as fh:
        fh.write("movie_id,year\n7,1960\n")
    (m,) = read_csv_movies(spark, os.path.join(folder, "movies2.csv")).collect()
    assert (m.title, m.release_year, m.genres) == ("Movie 7", 1960, [])


def test_prepared_titles_survive_the_csv_reader(spark, folder):
    from reelrank.sources.files import read_csv_movies

    rows = [(1, "  Falcon (1997) ", "Drama"), (2, 'The "Big" One, (2001)', "A|B"), (2, 'The "Big" One, (2001)', "A|B"), (3, "Back\\slash", "")]
    ratings = spark.createDataFrame([(1, 1, 4.0, 5)], SCHEMAS["ratings"])
    out = os.path.join(folder, "exact")
    prepare_dataset(spark.createDataFrame(rows, SCHEMAS["movies"]), ratings, out)
    back = read_csv_movies(spark, os.path.join(out, "movies")).collect()
    assert sorted((r.item_id, r.title) for r in back) == sorted((i, t) for i, t, _ in rows)


def test_missing_column_stops_the_job(spark, folder):
    from reelrank.plans import ingest

    spark.createDataFrame([(1, "A", "Drama")], SCHEMAS["movies"]).write.parquet(os.path.join(folder, "movies.parquet"))
    spark.createDataFrame([(1, 1, 4.0)], "user_id long, item_id long, rating double").write.parquet(os.path.join(folder, "ratings.parquet"))
    with pytest.raises(ValueError):
        ingest.prepare_dataset(spark, folder)
