from formlearn.cli import main

main()
