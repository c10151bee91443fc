"""Models for estimation, forecasting, clustering, classification, rules and nearest neighbours."""
