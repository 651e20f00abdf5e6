"""Command-line entry: ``python -m clickpulse <job> --data DIR [options]``.

Batch jobs print their result; streaming jobs replay the stored tables of
``--data`` as a stream (or resume from ``--state``) and print the result.
``spark.checkpoint.dir`` must name a shared folder (``--checkpoint-dir`` or
the cluster's setting).
"""

from __future__ import annotations

import argparse

from clickpulse.plans import ads_reports, categories, dwell, loads, streams
from clickpulse.session import build_session

BATCH = {
    "top-categories": categories.top_categories_job,
    "top-category-sessions": categories.top_category_sessions_job,
    "page-avg-dwell": dwell.page_avg_dwell_job,
    "daily-top-categories": categories.daily_top_categories_report,
    "category-metrics": categories.category_metrics_report,
    "load-user-visit-action": loads.load_user_visit_action_job,
    "load-user-info": loads.load_user_info_job,
    "load-product-info": loads.load_product_info_job,
    "load-city-info": loads.load_city_info_job,
    "area-top-ads-approx": ads_reports.area_top_ads_approx_report,
    "ad-blacklist-detect-approx": ads_reports.ad_blacklist_detect_approx_report,
    "blacklist-merge": ads_reports.blacklist_merge_job,
}

STREAMING = {
    "ingest-ads-log": streams.ingest_ads_log_job,
    "ad-blacklist-enforced": streams.ad_blacklist_enforced_job,
    "ad-blacklist-detect": streams.ad_blacklist_detect_job,
    "ad-user-daily-counts": streams.ad_user_daily_counts_job,
    "ad-geo-daily-counts": streams.ad_geo_daily_counts_job,
    "area-top-ads": streams.area_top_ads_job,
    "area-top-ads-updates": streams.area_top_ads_updates_job,
    "ad-click-trend": streams.ad_click_trend_job,
    "line-counts": streams.line_counts_job,
    "ad-store-sync": streams.ad_store_sync_job,
    "ad-daily-closing": streams.ad_daily_closing_job,
    "top-categories-stream": streams.top_categories_stream_job,
}

DATED = {"top-categories", "top-category-sessions", "page-avg-dwell", "daily-top-categories", "category-metrics"}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clickpulse")
    parser.add_argument("job", choices=sorted([*BATCH, *STREAMING]))
    parser.add_argument("--data", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--start", help="first day, yyyy-MM-dd")
    parser.add_argument("--end", help="last day, yyyy-MM-dd")
    parser.add_argument("--state", help="streaming root folder; reuse it to resume")
    parser.add_argument("--checkpoint-dir", help="shared folder for state, when the cluster sets none")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    args = parser.parse_args(argv)

    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(f"clickpulse {args.job}", conf=conf)
    if args.job in BATCH:
        kwargs = {"start": args.start, "end": args.end} if args.job in DATED else {}
        result = BATCH[args.job](spark, args.data, **kwargs)
    else:
        result = STREAMING[args.job](spark, args.data, root=args.state)
    result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
