"""Column expressions for the shop's rules (parsing, labels, hashing, checks)."""

from basketry.functions.columns import (EMAIL_PATTERN, IN_STOCK, LEADING_INT_PATTERN,
                                        LOW_STOCK, OUT_OF_STOCK, cart_quantity, image_path,
                                        is_blank, is_email, landing_page, line_total,
                                        money_label, name_matches, parse_int, parse_price,
                                        password_hash, resolve_image, same_text_ignoring_case,
                                        stock_status, text_key, utc_date, utf16_length)

__all__ = ["EMAIL_PATTERN", "IN_STOCK", "LEADING_INT_PATTERN", "LOW_STOCK", "OUT_OF_STOCK",
           "cart_quantity", "image_path", "is_blank", "is_email", "landing_page", "line_total",
           "money_label", "name_matches", "parse_int", "parse_price", "password_hash",
           "resolve_image", "same_text_ignoring_case", "text_key",
           "utc_date", "utf16_length"]
