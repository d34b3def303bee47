"""Models for prediction, clustering, topic modelling, link recommendation and visitor identity resolution."""
