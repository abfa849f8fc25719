from zonemeter.cli import main

main()
