"""Generic distributed operators, independent of the weather and labour statistics domains."""
