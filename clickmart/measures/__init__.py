"""Dashboard measures: order value, funnel conversion rates and customer segment activity."""
