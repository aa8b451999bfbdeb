from helpers import assert_same_rows

from tidings.plans import matches as M


def test_match_posts_batch_equals_sql(spark, sf_dir, duck):
    assert_same_rows(M.match_posts_batch(spark, sf_dir), duck.execute(M.MATCH_POSTS_BATCH_SQL).df())
