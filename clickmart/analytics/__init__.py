"""Analytics on cleaned events: customers, products, sessions, baskets and browsing paths."""
