"""Synthetic edge-case rows appended to the sample export for testing."""

from __future__ import annotations

from datetime import datetime, timedelta

from tests.support import (
    make_favorite,
    make_image,
    make_inquiry,
    make_listing,
    offer,
    make_user,
)

# Base for ids and sequence numbers: far above the export's, and beyond double precision.
LARGE_ID = 2**60
# DST transitions in the test time zone: the first time does not exist, the second is ambiguous.
DST_GAP_TIME = datetime(2023, 3, 26, 3, 30)
DST_OVERLAP_TIME = datetime(2023, 10, 29, 3, 30)
SPECIAL_CHARS_TEXT = (
    " 'quoted' \"twice\", tab\t\tb \\N \\\\n \\t\r\nline\rfeed\n\0 🏡 end\\"
)

_WEEK = timedelta(days=7)
_HALF_HOUR = timedelta(minutes=30)
_SECOND = timedelta(seconds=1)

EDGE_CASE_ROWS = {
    "users": [
        make_user(-70, "_underscore"),
        make_user(0, "", "   "),
        make_user(LARGE_ID + 1, "  ", "Straße@example.com", created_at=DST_GAP_TIME),
        make_user(LARGE_ID + 2, "Mägi", "STRASE@example.com "),
        make_user(LARGE_ID + 3, "MAGI ", ""),
        make_user(LARGE_ID + 4, " magi", "magi"),
        make_user(LARGE_ID + 63, "Жора\t", phone_number=""),
    ],
    "listings": [
        make_listing(-1, -70, price=-999_999_999_999, description="", zipcode=""),
        make_listing(
            LARGE_ID + 1,
            LARGE_ID + 3,
            address="5 Õun",
            city="Pärnu",
            description=SPECIAL_CHARS_TEXT,
        ),
        make_listing(
            LARGE_ID + 2,
            LARGE_ID + 2,
            address="5 OUN ",
            city="parnu ",
            listing_at=DST_GAP_TIME,
        ),
        make_listing(
            LARGE_ID + 3,
            LARGE_ID + 2,
            address="5 oun",
            city="PARNU",
            state="Pärnu",
            status=None,
        ),
        make_listing(
            LARGE_ID + 4,
            LARGE_ID + 9,
            city=" Pärnu",
            description="\\N",
            listing_at=DST_OVERLAP_TIME,
        ),
        make_listing(
            LARGE_ID + 5,
            0,
            city="Pärnu",
            status="sold",
            sqft=4_294_967_295,
            zipcode="00100",
        ),
        make_listing(
            LARGE_ID + 6,
            0,
            city="",
            price=0,
            sqft=0,
            bedrooms=-1,
            status="Sold ",
            zipcode="NULL",
        ),
        make_listing(
            LARGE_ID + 7, 0, city="*", address="a" * 256, property_type="castle"
        ),
    ],
    "property_images": [
        make_image(LARGE_ID + 1, LARGE_ID + 1, 0, img_url="https://img.example/Ä"),
        make_image(LARGE_ID + 2, LARGE_ID + 1, 0, img_url="HTTPS://IMG.EXAMPLE/a "),
        make_image(LARGE_ID + 3, LARGE_ID + 1, -5, alt_text=SPECIAL_CHARS_TEXT),
        make_image(LARGE_ID + 4, LARGE_ID + 4, 2**40),
    ],
    "favorites": [
        make_favorite(LARGE_ID + 1, LARGE_ID + 2, LARGE_ID + 1, DST_GAP_TIME),
        make_favorite(LARGE_ID + 2, LARGE_ID + 2, LARGE_ID + 1, DST_GAP_TIME - _SECOND),
        make_favorite(LARGE_ID + 3, LARGE_ID + 3, LARGE_ID + 1, DST_OVERLAP_TIME),
        make_favorite(LARGE_ID + 4, 0, LARGE_ID + 4),
        make_favorite(LARGE_ID + 5, -70, -1),
    ],
    "inquiries": [
        make_inquiry(
            LARGE_ID + 1,
            LARGE_ID + 2,
            LARGE_ID + 1,
            DST_GAP_TIME - _HALF_HOUR,
            message=SPECIAL_CHARS_TEXT,
        ),
        make_inquiry(
            LARGE_ID + 2,
            LARGE_ID + 2,
            LARGE_ID + 1,
            DST_GAP_TIME,
            agent_id=LARGE_ID + 3,
        ),
        make_inquiry(
            LARGE_ID + 3,
            LARGE_ID + 2,
            LARGE_ID + 2,
            DST_GAP_TIME + _HALF_HOUR,
            agent_id=LARGE_ID + 9,
        ),
        make_inquiry(
            LARGE_ID + 4,
            LARGE_ID + 2,
            LARGE_ID + 2,
            DST_GAP_TIME + 2 * _HALF_HOUR + _SECOND,
        ),
        make_inquiry(
            LARGE_ID + 5,
            LARGE_ID + 3,
            LARGE_ID + 1,
            DST_OVERLAP_TIME + _WEEK,
            message=None,
        ),
        make_inquiry(
            LARGE_ID + 6,
            LARGE_ID + 3,
            LARGE_ID + 1,
            DST_OVERLAP_TIME + _WEEK + _SECOND,
            message="\t",
        ),
        make_inquiry(LARGE_ID + 7, 0, LARGE_ID + 3, datetime(2024, 1, 16, 12)),
        make_inquiry(LARGE_ID + 8, 0, LARGE_ID + 3, datetime(2024, 1, 16, 11, 59, 59)),
        make_inquiry(LARGE_ID + 9, 0, LARGE_ID + 3, datetime(2024, 3, 1), agent_id=0),
    ],
    "incoming_users": [
        offer(make_user(-3, "chain-a", "x@chain.example")),
        offer(make_user(-2, "chain-b", "x@chain.example")),
        offer(make_user(-1, "chain-b", "y@chain.example")),
        offer(make_user(LARGE_ID + 1, "ä" * 50)),
        offer(make_user(LARGE_ID + 2, "🏡" * 51)),
        offer(make_user(LARGE_ID + 3, "CHAIN-B ", "strase@example.com")),
        offer(make_user(LARGE_ID + 4, "\t", " ")),
        offer(make_user(LARGE_ID + 5, " ", "") | {"password_hash": None}),
        offer(make_user(LARGE_ID + 6, " ") | {"email": None}),
    ],
    "incoming_listings": [
        offer(
            make_listing(
                LARGE_ID + 1,
                LARGE_ID + 2,
                address="5 ÕUN",
                city="Pärnu",
                status="SÖLD  ",
            )
        ),
        offer(
            make_listing(
                LARGE_ID + 1,
                LARGE_ID + 2,
                address="5 ÕUN",
                city="Pärnu",
                status="SÖLD  ",
            )
        ),
        offer(
            make_listing(
                LARGE_ID + 2, price=2**63 - 1, bedrooms=2**31 - 1, sqft=-(2**63)
            )
        ),
        offer(
            make_listing(
                LARGE_ID + 3,
                0,
                price=-999_999_999_999,
                bedrooms=255,
                listing_at=DST_GAP_TIME,
            )
        ),
        offer(make_listing(LARGE_ID + 4, status=" active", property_type="")),
        offer(make_listing(LARGE_ID + 5, 0, description="ä" * 32_768)),
    ],
    "incoming_images": [
        offer(
            make_image(LARGE_ID + 1, LARGE_ID + 1, 7, img_url="https://img.example/a")
        ),
        offer(make_image(LARGE_ID + 2, LARGE_ID + 1, 7)),
        offer(make_image(LARGE_ID + 3, LARGE_ID + 2, -1)),
        offer(make_image(LARGE_ID + 4, None, None)),
    ],
    "incoming_favorites": [
        offer(make_favorite(LARGE_ID + 1, 0, 0, None)),
        offer(make_favorite(LARGE_ID + 2, 0, 0, DST_OVERLAP_TIME)),
        offer(make_favorite(LARGE_ID + 3, 0, 0, DST_GAP_TIME)),
        offer(make_favorite(LARGE_ID + 4, -70, -1)),
    ],
    "incoming_inquiries": [
        offer(make_inquiry(LARGE_ID + 1, 0, -1, message="\xa0")),
        offer(make_inquiry(LARGE_ID + 2, 0, -1, message="  ", phone_number="")),
        offer(
            make_inquiry(
                LARGE_ID + 3, LARGE_ID + 9, LARGE_ID + 99, agent_id=LARGE_ID + 9
            )
        ),
        offer(make_inquiry(LARGE_ID + 4, 0, -1, DST_GAP_TIME, agent_id=LARGE_ID + 9)),
    ],
}
