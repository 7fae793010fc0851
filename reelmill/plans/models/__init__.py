"""Models for matching listings to ids, classifying ids as movies and predicting missing ratings."""
